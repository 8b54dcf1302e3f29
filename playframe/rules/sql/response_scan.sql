SELECT endpoint, request_key, fetched_at, strlen(body) AS body_bytes FROM responses WHERE endpoint = 'playbyplayv3'
