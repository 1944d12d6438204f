SELECT * FROM latest_values
