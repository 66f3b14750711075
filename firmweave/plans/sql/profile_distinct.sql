SELECT source, column_name, distinct_values FROM $profile_sources
