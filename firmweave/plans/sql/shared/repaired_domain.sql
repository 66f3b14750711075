-- The bare host in the column "domain", or the value as it is if that host has no dot.
[
    if(contains(host, '.'), host, domain)
    FOR host IN [
        translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || $blanks, 'abcdefghijklmnopqrstuvwxyz')
            .regexp_replace('\Ahttps?://', '')
            .regexp_replace('(?s)[/?#:].*', '')
            .regexp_replace('\Awww[.]', '')
            .rtrim('.')
    ]
][1]
