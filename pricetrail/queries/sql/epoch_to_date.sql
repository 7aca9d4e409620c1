SELECT dealid, snapshot_date, releasedate, release_date FROM ${typed_deals}
