-- Purchase lines, exact dollar sum and units per vendor number and raw vendor name.
SELECT VendorNumber, VendorName,
       count(*) AS TotalPurchases,
       CAST(SUM(CAST(round(Dollars * 100) AS BIGINT)) AS DOUBLE) / 100 AS TotalPurchaseDollars,
       CAST(SUM(Quantity) AS BIGINT) AS TotalPurchaseQty
FROM purchases
GROUP BY VendorNumber, VendorName
