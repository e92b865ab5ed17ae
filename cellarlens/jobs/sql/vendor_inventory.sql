-- Units on hand per vendor in each snapshot; 0 where a vendor is missing from one.
WITH b AS (
    SELECT VendorNumber, CAST(SUM(onHand) AS BIGINT) AS BeginInventory
    FROM begin_inventory WHERE VendorNumber IS NOT NULL GROUP BY VendorNumber
),
e AS (
    SELECT VendorNumber, CAST(SUM(onHand) AS BIGINT) AS EndInventory
    FROM end_inventory WHERE VendorNumber IS NOT NULL GROUP BY VendorNumber
)
SELECT coalesce(b.VendorNumber, e.VendorNumber) AS VendorNumber,
       coalesce(b.BeginInventory, 0) AS BeginInventory,
       coalesce(e.EndInventory, 0) AS EndInventory
FROM b FULL OUTER JOIN e ON b.VendorNumber = e.VendorNumber
