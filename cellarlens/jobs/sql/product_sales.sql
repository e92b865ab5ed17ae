-- Units, dollars, summed unit prices and excise tax sold per vendor and brand.
SELECT VendorNo, Brand,
       CAST(SUM(SalesQuantity) AS BIGINT) AS TotalSalesQuantity,
       CAST(SUM(CAST(round(SalesDollars * 100) AS BIGINT)) AS DOUBLE) / 100 AS TotalSalesDollars,
       CAST(SUM(CAST(round(SalesPrice * 100) AS BIGINT)) AS DOUBLE) / 100 AS TotalSalesPrice,
       CAST(SUM(CAST(round(ExciseTax * 100) AS BIGINT)) AS DOUBLE) / 100 AS TotalExciseTax
FROM store_sales
GROUP BY VendorNo, Brand
