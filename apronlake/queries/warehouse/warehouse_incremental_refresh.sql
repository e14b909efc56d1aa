-- Increments add up to the report of a full refresh.
SELECT * FROM ${warehouse_refresh}
