-- Once the jobs have caught up, running side by side makes no difference.
SELECT * FROM ${responses_to_dashboard}
