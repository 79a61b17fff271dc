SELECT 'pod-0' AS worker, symbol_code, symbol_index, if(shards.worker = 'pod-0', 'subscribe', 'unsubscribe') AS action
FROM ${assign_round_robin} AS shards
