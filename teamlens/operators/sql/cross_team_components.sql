WITH RECURSIVE nodes AS (
  SELECT DISTINCT team_id AS node FROM stg_teams
), links AS (
  SELECT DISTINCT m.team_id AS src, e.team_id AS dst
  FROM (SELECT DISTINCT event_id, membership_id FROM stg_event_rsvps) r
  JOIN (SELECT DISTINCT membership_id, team_id FROM stg_memberships) m ON r.membership_id = m.membership_id
  JOIN (SELECT DISTINCT event_id, team_id FROM stg_events) e ON r.event_id = e.event_id
  WHERE m.team_id <> e.team_id
    AND m.team_id IN (SELECT node FROM nodes) AND e.team_id IN (SELECT node FROM nodes)
), both_ways AS (
  SELECT src, dst FROM links UNION SELECT dst, src FROM links
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT reach.node, both_ways.dst FROM reach JOIN both_ways ON reach.other = both_ways.src
), comp AS (
  SELECT node, min(other) AS component_id FROM reach GROUP BY node
)
SELECT node AS team_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
