SELECT r.*, logical_date + to_hours(due) AS deadline
FROM task_runs r JOIN (VALUES ('ingest', 4), ('silver', 5), ('gold', 6), ('retrain', 3)) d(stage, due) USING (stage)
