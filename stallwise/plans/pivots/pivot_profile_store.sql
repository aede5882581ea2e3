SELECT ad_kind, profile_name, spec, sent_at AS updated_at,
       row_number() OVER (ORDER BY sent_at DESC, event_no DESC)::INT AS list_position
FROM (
    SELECT * FROM pivot_profiles
    WHERE request IN ('save', 'delete') AND ad_kind != '' AND profile_name != ''
    QUALIFY event_no = max(event_no) OVER (PARTITION BY ad_kind, profile_name)
)
WHERE request = 'save'
