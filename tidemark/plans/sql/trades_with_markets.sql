-- Trades with their market's reference attributes.
SELECT t.topic, t."partition", t."offset", t.symbol, t.ts, t.price, t.quantity,
    m.base_asset, m.quote_asset, m.tick_size, m.lot_size, m.status
FROM trades t LEFT JOIN markets m ON t.symbol = m.symbol
