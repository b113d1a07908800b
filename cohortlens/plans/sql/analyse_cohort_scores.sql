-- Table 01 of the whole analysis: accumulated, pseudonymised submissions with composites.
SELECT * FROM {{drop_identifiers}}
