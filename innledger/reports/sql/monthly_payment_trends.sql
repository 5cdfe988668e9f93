-- Loaded payments per month and method name.
-- uses: loaded_payments, method_members
SELECT year(payment_date)::SMALLINT AS year, rpad(monthname(payment_date), 9, ' ') AS month_name,
       month(payment_date)::SMALLINT AS month_num, method_name, count(*) AS transaction_count,
       sum(net_amount)::DECIMAL(22, 2) AS net_revenue,
       sum(if(is_refund, amount, NULL))::DECIMAL(22, 2) AS refunded
FROM loaded_payments JOIN method_members ON method_code = payment_method
GROUP BY ALL
