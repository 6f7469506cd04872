WITH sales AS (SELECT *, isodow(sales_date) AS weekday FROM {{sale_lines}})
SELECT
    country_name,
    year(sales_date)::INTEGER AS year,
    sum(if(weekday = 1, total_amount, 0))::DECIMAL(20, 4) AS monday,
    sum(if(weekday = 2, total_amount, 0))::DECIMAL(20, 4) AS tuesday,
    sum(if(weekday = 3, total_amount, 0))::DECIMAL(20, 4) AS wednesday,
    sum(if(weekday = 4, total_amount, 0))::DECIMAL(20, 4) AS thursday,
    sum(if(weekday = 5, total_amount, 0))::DECIMAL(20, 4) AS friday,
    sum(if(weekday = 6, total_amount, 0))::DECIMAL(20, 4) AS saturday,
    sum(if(weekday = 7, total_amount, 0))::DECIMAL(20, 4) AS sunday,
    sum(total_amount)::DECIMAL(20, 4) AS sales_amount,
    list_position(
        [monday, tuesday, wednesday, thursday, friday, saturday, sunday],
        greatest(monday, tuesday, wednesday, thursday, friday, saturday, sunday)
    ) AS best_day_of_week
FROM sales
GROUP BY country_name, year(sales_date)
