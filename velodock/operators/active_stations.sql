SELECT * FROM station_snapshots WHERE is_installed AND is_renting
