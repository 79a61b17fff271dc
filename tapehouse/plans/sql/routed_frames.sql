SELECT *, if(json_valid(frame), frame, NULL)::JSON AS body,
       if(json_type(body, '$.topic') = 'VARCHAR', split_part(body ->> 'topic', '+', 1), NULL) AS route,
       if(route IS NOT NULL AND regexp_full_match(body ->> 'conid', '[+-]?[0-9]+'),
          try_cast(body ->> 'conid' AS BIGINT), NULL) AS conid
FROM (SELECT DISTINCT * FROM raw_frames)
