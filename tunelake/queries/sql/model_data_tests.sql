SELECT model, column_name, test_name, count(*) FILTER (fails) AS failures, failures = 0 AS passed
FROM {tested_cells}
GROUP BY model, column_name, test_name
