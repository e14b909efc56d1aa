WITH raw_arrivals AS ${topic_snapshots}
SELECT * FROM ${delay_by_hour}
