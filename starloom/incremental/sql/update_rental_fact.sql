SELECT rental_id, paid AS amount_before, paid AS amount, 0::BIGINT AS merged_payments
FROM (
    SELECT rental_id, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS paid
    FROM rental LEFT JOIN single_payments USING (rental_id)
    GROUP BY rental_id
)
