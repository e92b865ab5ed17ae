-- Freight charged per vendor over all invoice rows.
SELECT VendorNumber,
       CAST(SUM(CAST(round(Freight * 100) AS BIGINT)) AS DOUBLE) / 100 AS FreightCost
FROM vendor_invoice
GROUP BY VendorNumber
