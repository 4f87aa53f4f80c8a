SELECT model, count(DISTINCT id) AS row_count, count(DISTINCT (column_name, test_name))::INT AS tests,
    (count(DISTINCT (column_name, test_name)) FILTER (fails))::INT AS failed_tests, failed_tests = 0 AS passed
FROM {tested_cells}
GROUP BY model
