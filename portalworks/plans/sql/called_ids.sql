-- Every entry of the three id lists.
SELECT usage_date, uri, unnest(pids).pid AS called_id, unnest(pids).cnt AS calls FROM api_usage
UNION ALL SELECT usage_date, uri, unnest(rids).rid, unnest(rids).cnt FROM api_usage
UNION ALL SELECT usage_date, uri, unnest(ids).id, unnest(ids).cnt FROM api_usage
