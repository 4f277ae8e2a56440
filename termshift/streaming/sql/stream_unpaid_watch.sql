SELECT service_id, client_id, count(*) AS open_invoices, count(*) FILTER (paid > 0) AS part_paid,
       min(date_due) AS oldest_due
FROM (SELECT DISTINCT * FROM open_links)
GROUP BY service_id, client_id
