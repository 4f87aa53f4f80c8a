SELECT b.feature, bin::INT AS bin, count(reading) AS tracks,
    count(reading) / nullif(sum(count(reading)) OVER (PARTITION BY b.feature), 0) AS share
FROM {measure_bounds} b JOIN range(20) AS bins(bin) ON true
LEFT JOIN {feature_readings} r ON r.feature = b.feature AND least(floor(reading * 20), 19) = bin
GROUP BY b.feature, bin
