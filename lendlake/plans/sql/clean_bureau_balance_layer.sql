-- Distinct monthly statuses whose credit is a known bureau credit.
SELECT DISTINCT * FROM bureau_balance
WHERE sk_id_bureau IN (SELECT sk_id_bureau FROM bureau WHERE sk_id_bureau IS NOT NULL)
