-- Schema grants made directly, not by the system user, other than CREATE_VIEW.
SELECT * FROM info_schema_privileges
WHERE inherited_from = 'NONE' AND grantor IS DISTINCT FROM 'System user' AND privilege_type IS DISTINCT FROM 'CREATE_VIEW'
