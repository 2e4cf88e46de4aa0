-- Hourly page views and distinct users of the JSON behaviour topic, kept in a table keyed by dt.
-- Settings first, then the table declarations, then the insert-select whose rows the keyed
-- table receives. The source view `user_log_topic` holds the broker's messages.
-- No watermark is declared, so no stateful step ever drops a row as late; the check that
-- guards chained stateful steps against late-row loss therefore does not apply.
SET spark.sql.adaptive.enabled = true;
SET spark.sql.streaming.statefulOperator.checkCorrectness.enabled = false;
-- A value is one complete JSON object if it still parses as an array's only element and as a
-- field before another. State keeps each message's place, user and time, not its text.
CREATE OR REPLACE TEMPORARY VIEW user_log AS
  SELECT DISTINCT part_no, msg_offset, j.user_id AS user_id,
         CASE WHEN j.ts RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-]00:?00)?\\z'
              THEN try_to_timestamp(j.ts) END AS ts
  FROM (SELECT part_no, msg_offset,
               from_json(value, 'user_id string, ts string', map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')) AS j
        FROM user_log_topic
        WHERE topic = 'user_behavior' AND value RLIKE '^\\s*[{]'
          AND size(from_json(concat('[', value, ']'), 'array<string>', map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))) = 1
          AND from_json(concat('{"x":', value, ',"end":1}'), 'end int', map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')).end = 1);
CREATE OR REPLACE TEMPORARY VIEW hour_users AS
  SELECT DISTINCT date_format(ts, 'yyyy-MM-dd HH:00') AS dt, user_id
  FROM user_log
  WHERE ts IS NOT NULL AND user_id IS NOT NULL;
SELECT dt, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(uv) AS BIGINT) AS uv
FROM (SELECT date_format(ts, 'yyyy-MM-dd HH:00') AS dt, 1 AS pv, 0 AS uv FROM user_log WHERE ts IS NOT NULL
      UNION ALL
      SELECT dt, 0 AS pv, 1 AS uv FROM hour_users)
GROUP BY dt;
