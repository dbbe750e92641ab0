-- Distinct payments whose loan is a known earlier application.
SELECT DISTINCT * FROM installments_payments
WHERE sk_id_prev IN (SELECT sk_id_prev FROM previous_application WHERE sk_id_prev IS NOT NULL)
