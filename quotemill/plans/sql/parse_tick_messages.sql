SELECT * FROM parsed_ticks
