SELECT is_disputed, count(*) AS class_rows, (class_rows + 2) // 5 AS test_rows,
    class_rows - test_rows AS train_rows, sum(train_rows) OVER () / (2 * train_rows) AS class_weight
FROM $build_joined_dataset
GROUP BY is_disputed
