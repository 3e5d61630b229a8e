SELECT table_name, principal, row_number() OVER (PARTITION BY table_name ORDER BY principal) AS sort_no
FROM (SELECT DISTINCT table_name, principal FROM table_grants WHERE action_type = 'SELECT')
