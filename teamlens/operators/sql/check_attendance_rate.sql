SELECT * FROM attendance_rate_30_days
WHERE overall_attendance_rate_percentage_last_30_days < 0 OR overall_attendance_rate_percentage_last_30_days > 100
