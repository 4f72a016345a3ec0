SELECT claim_id, line_num, member_id, payer_id, claim_status, service_from, billed_amount, paid_amount_final,
       latest_denial_code_final, last_remit_dt_final, e_sk
FROM claim_line_fact
