-- Sale lines grouped by bottle size: sum of dollars, mean units, interpolated median unit price,
-- distinct brands and line count; lines without a size are dropped.
SELECT Size,
       coalesce(sum(SalesDollars), 0) AS SalesDollars,
       avg(SalesQuantity) AS SalesQuantity,
       median(SalesPrice) AS SalesPrice,
       count(DISTINCT Brand) AS Brand,
       count(*) AS InventoryId
FROM store_sales
WHERE Size IS NOT NULL
GROUP BY Size
