-- Build and check results per invocation and layer.
SELECT invocation_id,
       CASE WHEN starts_with(name, 'stg_') THEN 'staging'
            WHEN starts_with(name, 'int_') THEN 'intermediate' ELSE 'other' END AS layer,
       list_sort(list_distinct(list(name))) AS names,
       count(*) AS n_results,
       bool_or(lower(status) IN ('error', 'fail')) AS has_problem
FROM build_results
GROUP BY ALL
