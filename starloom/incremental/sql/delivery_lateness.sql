WITH deliveries (table_name, booked_at, loaded_at) AS (
    SELECT 'payment', payment_date, loaded_at FROM single_payments
    UNION ALL SELECT 'order_header', order_date, loaded_at FROM order_header
    UNION ALL SELECT 'order_detail', order_date, loaded_at FROM dated_lines
),
delays AS (
    SELECT table_name, greatest(date_diff('month', booked_at, loaded_at), 0)::INT AS months_late, count(*) AS row_count
    FROM deliveries WHERE booked_at IS NOT NULL GROUP BY ALL
)
SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY months_late)
          / sum(row_count) OVER (PARTITION BY table_name) AS share_arrived
FROM delays
