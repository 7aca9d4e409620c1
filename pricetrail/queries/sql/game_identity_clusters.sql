WITH RECURSIVE deals AS (SELECT DISTINCT game_id, deal_id FROM warehouse_prices WHERE game_id IS NOT NULL),
titles AS (SELECT DISTINCT game_id, ${title_form: game_title} AS form FROM warehouse_prices WHERE game_id IS NOT NULL),
links AS (
    SELECT a.game_id, b.game_id AS other FROM deals a JOIN deals b USING (deal_id)
    UNION
    SELECT a.game_id, b.game_id FROM titles a JOIN titles b USING (form) WHERE form <> ''
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.game_id, links.other FROM reachable JOIN links ON links.game_id = reachable.other
)
SELECT game_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY game_id
