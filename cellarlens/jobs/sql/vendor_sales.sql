-- Sale lines, exact dollar sum, units and plain mean unit price per vendor.
SELECT VendorNo AS VendorNumber,
       count(*) AS TotalSales,
       CAST(SUM(CAST(round(SalesDollars * 100) AS BIGINT)) AS DOUBLE) / 100 AS TotalSalesDollars,
       CAST(SUM(SalesQuantity) AS BIGINT) AS TotalSalesQty,
       CAST(SUM(CAST(round(SalesPrice * 100) AS BIGINT)) AS DOUBLE) / 100 / count(SalesPrice) AS AvgSalesPrice
FROM store_sales
GROUP BY VendorNo
