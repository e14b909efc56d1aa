WITH raw_arrivals AS MATERIALIZED ${raw_reload}
SELECT report.*, row_count AS model_rows, delayed_flights
FROM ${quality_report} AS report
JOIN ${build_models} USING (model)
