SELECT *, domain_rows > 1 AS shared FROM $key_multiplicity
