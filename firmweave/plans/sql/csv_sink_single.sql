SELECT trim(COLUMNS(* EXCLUDE score), $blanks), score FROM $fused_companies
