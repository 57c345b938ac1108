-- Log returns between adjacent hours.
SELECT this.symbol, this.hour_start, ln(this.close_price / earlier.close_price) AS value
FROM hourly_closes AS this
JOIN hourly_closes AS earlier
    ON earlier.symbol = this.symbol AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
