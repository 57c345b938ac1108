-- The newest arrival, which stands for the present.
SELECT max(arrived_at) AS as_of FROM all_ticks
