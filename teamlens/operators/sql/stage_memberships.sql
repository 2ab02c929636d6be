SELECT * FROM stg_memberships
