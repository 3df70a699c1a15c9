-- Each requisition's decoded place list.
WITH decoded AS (
    SELECT *, CASE WHEN json_valid(location_text) THEN location_text::JSON END AS places FROM parse_requisitions
)
SELECT capture_id, pos, location_text,
    CASE
        WHEN json_type(places) = 'ARRAY' AND [t FOR t IN json_type(places, '$[*]') IF t <> 'VARCHAR'] = []
            THEN [trim(regexp_replace(p, 'Romania-', ''), '{blanks}') FOR p IN json_extract_string(places, '$[*]')]
        WHEN regexp_matches(location_text, 'Bucuresti|Bucharest') THEN ['București']
        WHEN contains(location_text, 'Cluj') THEN ['Cluj-Napoca']
        ELSE ['România']
    END AS location
FROM decoded
