-- Expects a relation deal_records with one JSON object per row in its column record.
SELECT
    * EXCLUDE (record),
    record ->> 'dealID' AS dealid,
    record ->> 'gameID' AS gameid,
    record ->> 'storeID' AS storeid,
    record ->> 'title' AS title,
    record ->> 'isOnSale' AS isonsale,
    record ->> 'normalPrice' AS normalprice,
    record ->> 'salePrice' AS saleprice,
    record ->> 'metacriticScore' AS metacriticscore,
    record ->> 'steamRatingText' AS steamratingtext,
    record ->> 'steamRatingPercent' AS steamratingpercent,
    record ->> 'dealRating' AS dealrating,
    ${json_integer: json_extract(record, 'releaseDate')} AS releasedate,
    record ->> 'thumb' AS thumb
FROM deal_records
