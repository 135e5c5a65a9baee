WITH ${zoned_rows}, ${latest_state_rows}
SELECT * FROM latest_state_rows
