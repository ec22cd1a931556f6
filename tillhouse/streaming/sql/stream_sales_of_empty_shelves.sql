SELECT DISTINCT sale.seq AS sale_seq, stock.seq AS stock_seq, sale_id, store_id, product_id, quantity,
       stock.updated_at AS counted_at, sale.updated_at AS sold_at
FROM ({{ judged_sales }}) AS sale JOIN ({{ judged_inventory }}) AS stock USING (store_id, product_id)
WHERE sale.flaw IS NULL AND stock.flaw IS NULL AND quantity_on_hand = 0
  AND sale.updated_at BETWEEN stock.updated_at AND stock.updated_at + INTERVAL 24 HOURS
