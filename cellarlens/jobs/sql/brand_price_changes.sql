-- Vendor and brand pairs bought at more than one positive unit cost, with the cost on the
-- earliest and latest order date (lower cost first and higher cost last on a tie).
WITH priced AS (
    SELECT * FROM purchases WHERE PurchasePrice > 0
),
ordered AS (
    SELECT VendorNumber, Brand, PurchasePrice,
           row_number() OVER (PARTITION BY VendorNumber, Brand ORDER BY PODate, PurchasePrice) AS first_rank,
           row_number() OVER (PARTITION BY VendorNumber, Brand ORDER BY PODate DESC, PurchasePrice DESC) AS last_rank
    FROM priced
),
ends AS (
    SELECT VendorNumber, Brand,
           max(CASE WHEN first_rank = 1 THEN PurchasePrice END) AS first_price,
           max(CASE WHEN last_rank = 1 THEN PurchasePrice END) AS last_price
    FROM ordered GROUP BY VendorNumber, Brand
),
totals AS (
    SELECT VendorNumber, Brand, count(DISTINCT PurchasePrice) AS prices,
           CAST(SUM(Quantity) AS BIGINT) AS units,
           CAST(SUM(CAST(round(Dollars * 100) AS BIGINT)) AS DOUBLE) / 100 AS dollars
    FROM priced GROUP BY VendorNumber, Brand
)
SELECT t.VendorNumber, t.Brand, t.prices, e.first_price, e.last_price, t.units, t.dollars,
       (e.last_price - e.first_price) / e.first_price * 100 AS change_pct
FROM totals t JOIN ends e ON t.VendorNumber = e.VendorNumber AND t.Brand = e.Brand
WHERE t.prices > 1
