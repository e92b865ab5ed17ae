-- Mean, lowest and highest list retail price per vendor.
SELECT VendorNumber,
       CAST(SUM(CAST(round(Price * 100) AS BIGINT)) AS DOUBLE) / 100 / count(Price) AS AvgPurchasePrice,
       min(Price) AS MinPrice,
       max(Price) AS MaxPrice
FROM purchase_prices
GROUP BY VendorNumber
