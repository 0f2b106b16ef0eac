SELECT date, date_key FROM spine
