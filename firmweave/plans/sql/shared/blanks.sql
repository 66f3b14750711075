-- The space and every control character below it.
array_to_string([chr(code::INT) FOR code IN range(33)], '')
