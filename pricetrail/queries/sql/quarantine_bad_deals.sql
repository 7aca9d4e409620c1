SELECT
    snapshot_date,
    dealid,
    gameid,
    storeid,
    dealid IS NULL AS null_key,
    count(dealid) OVER (PARTITION BY dealid, snapshot_date) > 1 AS repeated_key,
    coalesce(array_to_string([o.field_name FOR o IN outcomes IF o.lost AND o.raw IS NOT NULL], ','), '')
        AS failed_fields
FROM ${deal_field_outcomes}
QUALIFY null_key OR repeated_key OR failed_fields <> ''
