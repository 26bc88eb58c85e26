WITH report_cells AS (
    UNPIVOT (SELECT dt, [COLUMNS(* EXCLUDE (dt))::VARCHAR] FROM priority_report_full)
    ON COLUMNS(* EXCLUDE (dt)) INTO NAME column_name VALUE cell
),
filled AS (
    SELECT dt, column_name, count(*) AS row_count, count(*) FILTER (cell[1] IS NULL) AS null_rows,
        count(*) FILTER (
            cell[1] = CASE
                WHEN column_name = 'new_old_user_flag' THEN 'Old User'
                WHEN column_name = 'retailer_type' THEN 'Others'
                WHEN column_name IN (
                    'cancelled_after_ofd_flag', 'edt_adherence_flag', 'breached_flag',
                    'is_doctor_program', 'is_cc_skip', 'jit_flag', 'wrong_pincode_flag',
                    'priority_delivery_cashback', 'cashback_credited_flag', 'fm_pickup',
                    'green_to_jit_flag'
                ) THEN '0'
            END
        ) AS default_rows
    FROM report_cells
    GROUP BY ALL
)
SELECT dt, column_name, row_count, null_rows, null_rows / row_count AS null_share,
    sum(null_rows) OVER all_days / sum(row_count) OVER all_days AS usual_share,
    default_rows, default_rows / row_count AS default_share,
    sum(default_rows) OVER all_days / sum(row_count) OVER all_days AS usual_default_share
FROM filled
WINDOW all_days AS (PARTITION BY column_name)
