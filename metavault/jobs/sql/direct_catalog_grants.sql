-- Catalog grants made directly and not by the system user.
SELECT * FROM info_catalog_privileges WHERE inherited_from = 'NONE' AND grantor IS DISTINCT FROM 'System user'
