-- uses: orphan_checks, null_checks, duplicate_checks, business_rules
FROM orphan_checks UNION ALL FROM null_checks UNION ALL FROM duplicate_checks UNION ALL FROM business_rules
