SELECT * EXCLUDE domain_rows FROM $key_multiplicity WHERE domain_rows > 1
