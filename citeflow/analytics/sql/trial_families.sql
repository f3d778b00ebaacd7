WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.trial_id, b.trial_id AS other FROM trials a JOIN trials b USING (pmid)
), reachable AS (
    SELECT trial_id, trial_id AS origin FROM links
    UNION
    SELECT other, origin FROM reachable JOIN links USING (trial_id) WHERE origin < other
), placed AS (
    SELECT trial_id, min(origin) AS family_id FROM reachable GROUP BY trial_id
), families AS (
    SELECT family_id, count(DISTINCT trial_id) AS n_trials, count(DISTINCT pmid) AS n_papers
    FROM placed JOIN trials USING (trial_id) GROUP BY family_id
)
SELECT * FROM placed JOIN families USING (family_id)
