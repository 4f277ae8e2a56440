SELECT * FROM merged_services
