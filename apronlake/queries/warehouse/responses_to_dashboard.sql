WITH raw_arrivals AS ${normalize_arrivals}
SELECT * FROM ${delay_trend}
