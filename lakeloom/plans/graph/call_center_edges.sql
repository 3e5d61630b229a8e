SELECT * FROM call_center_links
