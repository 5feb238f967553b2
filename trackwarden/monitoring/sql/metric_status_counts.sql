SELECT sum(tests_passed)::BIGINT AS passing, sum(tests_failed)::BIGINT AS failing,
    sum(total_tests)::BIGINT AS total
FROM dimension_scores
