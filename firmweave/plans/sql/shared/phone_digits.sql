-- The digits of the column "phone"; null if there are none.
nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
