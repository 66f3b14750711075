SELECT * EXCLUDE distinct_values FROM $profile_sources
